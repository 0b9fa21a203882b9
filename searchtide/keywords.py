"""The ordered keyword list that defines the score columns of every trends table."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Keyword:
    """A search phrase and its three identifiers.

    ``label`` is the raw search phrase, used in file headers and related queries. ``name``
    identifies the keyword in reports, and ``column`` is the name of its score column.
    """

    label: str

    @property
    def name(self) -> str:
        return self.label.replace(" ", "_")

    @property
    def column(self) -> str:
        return re.sub(r"\W", "_", self.label.lower())


class Keywords:
    """Keywords in score column order, which determines tie-breaking and the top keyword."""

    def __init__(self, labels: Iterable[str]) -> None:
        self._items = tuple(Keyword(label) for label in labels)
        self.labels = tuple(keyword.label for keyword in self._items)
        self.names = tuple(keyword.name for keyword in self._items)
        self.columns = tuple(keyword.column for keyword in self._items)
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"two keywords would share a score column: {self.labels}")

    def __iter__(self) -> Iterator[Keyword]:
        return iter(self._items)

    def __len__(self) -> int:
        return len(self._items)

    def __repr__(self) -> str:
        return f"Keywords({list(self.labels)!r})"

    def find(self, identifier: str) -> Keyword:
        """Return the keyword with the given label, name or column."""
        for keyword in self._items:
            if identifier in (keyword.label, keyword.name, keyword.column):
                return keyword
        raise ValueError(f"{identifier!r} is not one of {self.labels}")

    def focus(self, identifier: str | None = None) -> Keyword:
        """Return the keyword used for key metrics and audits, defaulting to the first."""
        return self._items[0] if identifier is None else self.find(identifier)

    def pick(self, identifiers: Iterable[str] | None) -> Keywords:
        """Return the selected keywords in the given order, or all keywords for ``None``."""
        if identifiers is None:
            return self
        return Keywords(
            dict.fromkeys(self.find(identifier).label for identifier in identifiers)
        )


# Default marketing keywords, tracked unless the caller passes another list.
MARKETING = Keywords(
    [
        "SEO",
        "digital marketing",
        "social media marketing",
        "content marketing",
        "email marketing",
    ]
)
