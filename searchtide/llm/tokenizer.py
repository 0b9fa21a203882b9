"""Encodes texts to the ids of a SentencePiece model, and decodes them again.

Both are maps without a shuffle. A task normalises its texts by the model's own rules, segments
each distinct word of a slice once with the streaming Viterbi encoder, and gathers the ids in Arrow.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size
from sentencepiece import sentencepiece_model_pb2 as model_format

from searchtide.llm.batches import (
    BATCH_BYTES,
    SLICE_BYTES,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    flatten_to_bytes,
    slice_by_text_bytes,
    text_udf,
)
from searchtide.llm.viterbi import StreamingViterbi
from searchtide.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_SPACE_MARKER = "▁"
_SPELL_BYTES = 1 << 17


class Tokenizer:
    """A unigram or BPE tokenizer. Only the serialized model is shipped to executors."""

    def __init__(self, model: bytes) -> None:
        self._model = model
        spec = self._spec
        piece_types = spec.SentencePiece
        trainer = spec.trainer_spec
        if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
            raise ValueError("only unigram and BPE models are supported")
        has_unsupported = any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in spec.pieces
        )
        if has_unsupported or trainer.treat_whitespace_as_suffix:
            raise ValueError(
                "user-defined or unused pieces and suffixed spaces are not supported"
            )

    @classmethod
    def load(cls, path: str | os.PathLike[str]) -> Tokenizer:
        """Load a model file from the local filesystem of the machine that submits the job."""
        return cls(Path(path).read_bytes())

    def __getstate__(self) -> dict[str, bytes]:
        return {"_model": self._model}

    def encode(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and ``round_trip``, whether they decode to the input.

        Null and empty texts have no ids. No BOS or EOS tokens are added. The round trip fails
        where the model is lossy: through normalisation, on unknown characters if it has no byte
        fallback, and on U+2581, its own whitespace marker.
        """
        return_type = "struct<ids: array<int>, round_trip: boolean>"
        return text_udf(self._encode, return_type, BATCH_BYTES + SLICE_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array decodes to null.

        Control ids produce no output, null and unknown ids produce the model's unknown-token
        string, and invalid UTF-8 bytes produce U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for rows in slice_by_size(
                    pc.fill_null(id_lists.value_lengths(), 0).to_numpy(), SLICE_BYTES
                ):
                    yield self._decode(id_lists[rows])

        return arrow_udf(decode_batches, "string")(ids)

    def _encode(self, texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        chunks = [texts[rows] for rows in slice_by_text_bytes(texts)]
        words, word_bounds = zip(*map(self._split, chunks))
        word_counts = [*map(len, words)]
        words = pa.concat_arrays(words).dictionary_encode()
        distinct_word_ids = self._spell(words.dictionary)
        encoded = []
        for chunk, bounds, start in zip(
            chunks, word_bounds, sizes_to_offsets(word_counts)
        ):
            ids_by_word = distinct_word_ids.take(
                words.indices[start : start + bounds[-1]]
            )
            ids = to_list_array(
                ids_by_word.values, ids_by_word.offsets.to_numpy()[bounds]
            )
            round_trip = pc.equal(self._decode(ids), chunk)
            encoded.append(
                pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])
            )
        return pa.concat_arrays(encoded)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split texts into words, returning the words and each text's word offsets.

        No piece can cross a word boundary.
        """
        normalized = map(
            self._normalizer.normalize, texts.cast(pa.large_binary()).to_pylist()
        )
        unescaped = [text.replace(_SPACE_MARKER.encode(), b" ") for text in normalized]
        data, bounds = flatten_to_bytes(pa.array(unescaped, pa.binary()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(offsets, bounds)

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for rows in slice_by_text_bytes(words, _SPELL_BYTES):
            data, bounds = flatten_to_bytes(words[rows])
            chars = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.int32)
            char_bounds = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
            # Each id is stored at the first byte of its piece's last character.
            ids = np.full(len(data), -1, np.int32)
            word_char_offsets = np.searchsorted(char_bounds, bounds)
            for pieces, positions in self._viterbi.segment(chars, word_char_offsets):
                ids[char_bounds[positions]] = self._prefix_ids[pieces]
            is_unknown = ids[char_bounds[:-1]] == self._unknown_id
            unknown_idx = np.flatnonzero(np.repeat(is_unknown, np.diff(char_bounds)))
            if len(self._byte_ids):
                ids[unknown_idx] = self._byte_ids[data[unknown_idx]]
            else:
                ids[
                    unknown_idx[
                        (np.diff(unknown_idx, prepend=-2) == 1)
                        & ~np.isin(unknown_idx, bounds)
                    ]
                ] = -1
            token_idx = np.flatnonzero(ids >= 0)
            encoded.append(
                to_list_array(ids[token_idx], np.searchsorted(token_idx, bounds))
            )
        return pa.concat_arrays(encoded)

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self._surfaces)), self._unknown_id, ids)
        bounds = sizes_to_offsets(pc.fill_null(id_lists.value_lengths(), 0).to_numpy())
        data, starts = flatten_to_bytes(self._surfaces.take(ids))
        normalizer_spec = self._spec.normalizer_spec
        dummy_prefix = " " * (
            normalizer_spec.add_dummy_prefix or normalizer_spec.remove_extra_whitespaces
        )
        spans = itertools.pairwise(starts[bounds].tolist())
        texts = [
            str(data[a:b], "utf-8", "replace").removeprefix(dummy_prefix)
            for a, b in spans
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _of_kind(self, kind: str) -> dict[str, int]:
        piece_type = self._spec.SentencePiece.Type.Value(kind)
        return {
            p.piece: id_
            for id_, p in enumerate(self._spec.pieces)
            if p.type == piece_type
        }

    @cached_property
    def _spec(self) -> model_format.ModelProto:
        return model_format.ModelProto.FromString(self._model)

    @cached_property
    def _normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        return {
            piece.replace(_SPACE_MARKER, " "): id_
            for piece, id_ in self._of_kind("NORMAL").items()
        }

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            [id_ for _, id_ in sorted(self._of_kind("BYTE").items())], np.int32
        )

    @cached_property
    def _unknown_id(self) -> int:
        return min(self._of_kind("UNKNOWN").values())

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of the byte pairs between which a text can be split without changing its ids."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        if not len(self._byte_ids):
            # Without byte fallback, a run of unknown characters is one id and must stay in one word.
            separable[:, np.arange(256) != ord(" ")] = False
        for piece in self._piece_ids:
            for pair in itertools.pairwise(piece.encode()):
                separable[pair] = False
        return separable.ravel()

    @cached_property
    def _prefix_ids(self) -> np.ndarray:
        return np.array(
            [self._piece_ids.get(p, self._unknown_id) for p in self._viterbi.prefixes]
        )

    @cached_property
    def _viterbi(self) -> StreamingViterbi:
        pieces = self._spec.pieces
        trainer = self._spec.trainer_spec
        scores = {piece: pieces[id_].score for piece, id_ in self._piece_ids.items()}
        return StreamingViterbi(scores, merges=trainer.model_type == trainer.BPE)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The bytes that each id decodes to."""
        surfaces = [b""] * len(self._spec.pieces)
        surfaces[self._unknown_id] = self._spec.trainer_spec.unk_surface.encode()
        for piece, id_ in self._piece_ids.items():
            surfaces[id_] = piece.encode()
        for byte, id_ in enumerate(self._byte_ids):
            surfaces[id_] = bytes([byte])
        return pa.array(surfaces, pa.large_binary())


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``(doc_id, ids, n_tokens, round_trip)`` for every row, using ``Tokenizer.encode``.

    Null and duplicate document ids pass through, other columns are ignored, and an empty input
    produces an empty result.
    """
    encoded = docs.select("doc_id", tokenizer.encode("text").alias("encoded"))
    n_tokens = size("encoded.ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "encoded.ids", n_tokens, "encoded.round_trip")
