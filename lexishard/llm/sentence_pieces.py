"""SentencePiece BPE encoding and decoding of text columns, without a shuffle.

The sentencepiece library is only used to load the model. Each task splits a block of texts into
words, encodes each distinct word once with :mod:`lexishard.llm.merge_rounds`, and gathers the
token ids of each text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexishard.llm import flat
from lexishard.llm.frames import PortableBroadcast
from lexishard.llm.merge_rounds import MergeTable, merge_words

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
ENCODE_BLOCK_BYTES = 3 << 20
DECODE_BLOCK_IDS = 1 << 20

_SPACE_BYTE = ord(" ")
_NUM_CODE_POINTS = 0x110000
# Models with a different algorithm, normaliser or whitespace handling encode this text differently.
_PROBE_TEXT = (
    "  Unbelievably \ufb01ne\xa0e\u0301 \uff21\t\n  tokenizations 1234 \U0001f9ff "
)


class SentencePieceModel:
    """A SentencePiece BPE model with byte fallback, a dummy prefix and no normalisation.

    Raises ValueError for any other kind of model.
    """

    def __init__(self, path: str) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = processor.get_piece_size()
        vocab: dict[str, int] = {}
        surfaces = []
        self._byte_ids = np.full(256, -1, np.int32)
        for piece_id in range(self.size):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                vocab[piece] = piece_id

        # The second half of ``_surfaces`` holds start-of-text forms, without the dummy prefix.
        initial_surfaces = list(surfaces)
        for piece, piece_id in vocab.items():
            initial_surfaces[piece_id] = piece.removeprefix(" ").encode()
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._visible = np.array([bool(surface) for surface in surfaces])

        # An out-of-vocabulary character maps to symbol ``size + code point``, which never merges.
        self._symbols = np.arange(
            self.size, self.size + _NUM_CODE_POINTS, dtype=np.int32
        )
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = piece_id
        self._merges = _build_merge_table(
            vocab, {i: processor.get_score(i) for i in vocab.values()}
        )

        if (
            self._byte_ids.min() < 0
            or any(" " in piece.lstrip(" ") for piece in vocab)
            or self.encode(pa.array([_PROBE_TEXT])).to_pylist()
            != [processor.encode(_PROBE_TEXT)]
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        words, text_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.cast(pa.large_string())
        code_points = str(flat.unpack(unique_words)[0], "utf-8").encode("utf-32-le")
        symbols = self._symbols[np.frombuffer(code_points, "<u4")]
        merged = merge_words(
            symbols, pc.utf8_length(unique_words).to_numpy(), self._merges
        )
        ids_by_word = flat.to_list_array(*self._spell_unknown(*merged)).take(
            dict_encoded.indices
        )
        return flat.to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[text_offsets]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, skipping nulls and out-of-vocabulary ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = flat.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        is_visible = (
            (ids >= 0) & (ids < self.size) & self._visible.take(ids, mode="clip")
        )
        skipped = np.flatnonzero(~is_visible)
        ids = ids[is_visible]
        offsets = offsets - np.searchsorted(skipped, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += self.size
        data, piece_offsets = flat.unpack(self._surfaces.take(ids))
        # Byte pieces must not combine into a character across a skipped id.
        boundaries = np.union1d(offsets, skipped - np.arange(len(skipped)))
        data, segment_offsets = flat.unpack(
            _decode_utf8_lossy(flat.pack(data, piece_offsets[boundaries]))
        )
        return flat.pack(
            data, segment_offsets[np.searchsorted(boundaries, offsets)]
        ).cast(pa.string())

    def _spell_unknown(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: replace out-of-vocabulary characters with UTF-8 byte pieces."""
        is_unknown = symbols >= self.size
        code_points = (symbols[is_unknown] - self.size).astype("<u4")
        ids_per_symbol = np.ones(len(symbols), np.int64)
        ids_per_symbol[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, ids_per_symbol)
        utf8_bytes = code_points.tobytes().decode("utf-32-le").encode()
        ids[ids >= self.size] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, flat.lengths_to_offsets(ids_per_symbol)[offsets]


def encode(
    df: DataFrame,
    model: SentencePieceModel,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add ``output_col`` with the token ids of the whole text, matching the sentencepiece library.

    A null or empty text produces no ids, and malformed UTF-8 is read as U+FFFD. Rows are encoded
    independently, so duplicates are preserved and an empty input stays empty. Other columns pass
    through whatever they contain; an existing ``output_col`` is replaced.
    """
    broadcast_model = PortableBroadcast(df.sparkSession, model)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = broadcast_model.load()
        return map(tokenizer.encode, flat.iter_text_blocks(batches, ENCODE_BLOCK_BYTES))

    return df.withColumn(output_col, encode_udf(F.make_valid_utf8(text_col)))


def decode(
    df: DataFrame,
    model: SentencePieceModel,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add ``output_col`` with the text decoded from the token ids in ``ids_col``.

    A null or empty list decodes to an empty string. Control, null and out-of-vocabulary ids are
    skipped, and each byte piece that is not part of a valid character becomes U+FFFD. Rows and
    other columns are handled as in :func:`encode`.
    """
    broadcast_model = PortableBroadcast(df.sparkSession, model)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = broadcast_model.load()
        for id_lists in batches:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for block in flat.slice_by_size(sizes, DECODE_BLOCK_IDS):
                yield tokenizer.decode(id_lists[block])

    return df.withColumn(output_col, decode_udf(ids_col))


def round_trip(
    df: DataFrame,
    model: SentencePieceModel,
    text_col: str = "text",
    output_col: str = "pieces",
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in a single Python UDF.

    ``output_col`` is a struct of ``token_ids`` and ``decoded``.
    """
    broadcast_model = PortableBroadcast(df.sparkSession, model)

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = broadcast_model.load()
        for ids in map(
            tokenizer.encode, flat.iter_text_blocks(batches, ENCODE_BLOCK_BYTES)
        ):
            yield pa.StructArray.from_arrays(
                [ids, tokenizer.decode(ids)], ["token_ids", "decoded"]
            )

    return df.withColumn(output_col, round_trip_udf(F.make_valid_utf8(text_col)))


def _build_merge_table(vocab: dict[str, int], scores: dict[int, float]) -> MergeTable:
    """Build a merge rule for each pair that concatenates to a piece; higher scores merge first."""
    ranks = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    return MergeTable(
        [
            (
                vocab[piece[:split]],
                vocab[piece[split:]],
                ranks[scores[piece_id]],
                piece_id,
            )
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        ]
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, with leading spaces, and each text's word offset. No piece spans words."""
    data, offsets = flat.unpack(texts)
    if SPACE_MARKER.encode() in data.tobytes():
        data, offsets = flat.unpack(pc.replace_substring(texts, SPACE_MARKER, " "))
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], _SPACE_BYTE)
    offsets = offsets + flat.lengths_to_offsets(is_nonempty)
    is_space = data == _SPACE_BYTE
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return flat.pack(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _decode_utf8_lossy(segments: pa.Array) -> pa.Array:
    """Decode byte strings as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return segments.cast(pa.string())
    except pa.ArrowInvalid:
        texts = (
            segment.decode("utf-8", "surrogateescape")
            for segment in segments.to_pylist()
        )
        return pa.array([re.sub("[\udc80-\udcff]", "\ufffd", text) for text in texts])
