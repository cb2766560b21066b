"""SentencePiece encoding and decoding as column functions. No shuffle is required."""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size

from kickstand.llm import texts as T
from kickstand.llm.transducer import Transducer, compile_model

DEFAULT_MODEL = "piece_bpe_32k.model"

# Deduplicate words over large batches of text, then encode the distinct words in small batches.
_SLICE_BYTES = 8 * T.SLICE_BYTES
_SOLVED_BYTES = T.SLICE_BYTES // 4


def load_model(path: str | None = None) -> Transducer:
    """Load and compile a model file, defaulting to `DEFAULT_MODEL` in $TOKENIZER_DIR."""
    return compile_model(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)


def encode(text: Column | str, model: Transducer) -> Column:
    """Encode text as SentencePiece ids without BOS or EOS tokens. Null gives an empty array."""
    encode_udf = T.sliced_udf(partial(_encode, model=model), "array<int>", _SLICE_BYTES)
    return encode_udf(T.sanitize_text(text))


def decode(ids: Column | str, model: Transducer) -> Column:
    """Decode SentencePiece ids to text. A null array gives an empty string.

    Control ids produce no output. Null and out-of-vocabulary ids decode as the unknown piece, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return T.sliced_udf(partial(_decode, model=model), "string", T.SLICE_BYTES // 4)(
        ids
    )


def tokenize(docs: DataFrame, model: Transducer) -> DataFrame:
    """Return `doc_id`, `piece_ids`, `n_pieces` and `round_trip` for each input row.

    `round_trip` is true if decoding reproduces the text, which holds unless normalization changed
    it: as in SentencePiece, character mappings are not reversed, and a literal U+2581 decodes to a
    space. A null text is treated as empty. Null and duplicate ids pass through.
    Texts are never truncated, other columns are not read, and empty input returns no rows.
    """

    def encode_and_check_round_trip(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, model)
        return T.to_struct_array(
            ids=ids, round_trip=pc.equal(_decode(ids, model), texts)
        )

    tokenize_udf = T.sliced_udf(
        encode_and_check_round_trip, "ids array<int>, round_trip boolean", _SLICE_BYTES
    )
    return docs.select("doc_id", tokenize_udf(T.sanitize_text()).alias("coded")).select(
        "doc_id",
        col("coded.ids").alias("piece_ids"),
        size("coded.ids").cast("long").alias("n_pieces"),
        "coded.round_trip",
    )


def _encode(texts: pa.Array, model: Transducer) -> pa.Array:
    """Encode a batch of texts, computing the shortest path once per distinct word.

    No piece crosses a word boundary, so all paths converge there and words are independent.
    """
    words = _split_before_spaces(model.normalize(texts))
    # Sort the words because those with a common prefix share most of their arc weights.
    sort_order = pc.sort_indices(words.vocabulary).to_numpy()
    sorted_words = words.vocabulary.take(sort_order)
    path_chunks = [
        model.shortest_paths(sorted_words[batch])
        for batch in T.slice_by_size(sorted_words, _SOLVED_BYTES)
    ]
    paths = pa.chunked_array(path_chunks, pa.list_(pa.int32())).combine_chunks()
    paths = paths.take(np.argsort(sort_order)[words.codes])
    return T.to_list_array(
        paths.flatten(), T.sizes_to_bounds(paths.value_lengths())[words.bounds]
    )


def _split_before_spaces(texts: pa.Array) -> T.EncodedWords:
    """Split texts before each run of spaces and dictionary-encode the resulting words."""
    content = b"".join(texts.cast(pa.binary()).to_pylist())
    text_bounds = T.sizes_to_bounds(pc.binary_length(texts))
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    is_boundary = np.append(is_space & T.is_run_start(is_space), True)
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    ).dictionary_encode()
    return T.EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(offsets, text_bounds),
    )


def _decode(lists: pa.Array, model: Transducer) -> pa.Array:
    ids = lists.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    bounds = T.sizes_to_bounds(lists.value_lengths().fill_null(0))
    surfaces = T.to_list_array(model.surfaces.take(ids), bounds)
    prefix = b" " * model.adds_prefix
    texts = [
        content.removeprefix(prefix).decode(errors="replace")
        for content in pc.binary_join(surfaces, b"").to_pylist()
    ]
    return pa.array(texts, pa.string())
