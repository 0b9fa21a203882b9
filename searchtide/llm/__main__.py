"""Entry point for running corpus jobs with ``python -m searchtide.llm`` or ``spark-submit``."""

from searchtide.llm.cli import main

if __name__ == "__main__":
    main()
