import os
import random
from itertools import batched
from pathlib import Path

import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from kickstand.llm import queries
from kickstand.llm.pieces import DEFAULT_MODEL, decode, encode, load_model, tokenize
from kickstand.operators.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, get_physical_plan


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def jumbles(library):
    """Generate texts from random pieces, runs with tied scores and byte-fallback characters."""
    rng = random.Random(6)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32000)
    ]
    edge_cases = [
        " ",
        "  ",
        " " * 19,
        "\n",
        "\t",
        "=" * 21,
        "aaaaa",
        "🦩",
        "ᚠ",
        "<s>",
        "<0x41>",
        "▁",
        "2025",
    ]
    fragment_pools = [pieces, pieces[:500], edge_cases]
    return [
        "".join(
            rng.choice(rng.choice(fragment_pools)) for _ in range(rng.randrange(30))
        )
        for _ in range(3000)
    ]


def encode_corpus(spark, model, corpus):
    rows = (
        make_documents(spark, enumerate(corpus)).select(encode("text", model)).collect()
    )
    return [ids for (ids,) in rows]


def test_query_matches_sentencepiece_ids_and_round_trips(
    spark, sample_dir, sample_texts, library
):
    result = queries.piece_encoding(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    expected = {doc_id: library.encode(text) for doc_id, text in sample_texts.items()}
    assert {row.doc_id: row[1:] for row in result.collect()} == {
        doc_id: (ids, len(ids), True) for doc_id, ids in expected.items()
    }


def test_shortest_path_encoding_matches_bpe_merges(spark, model, library, jumbles):
    corpus = [*jumbles, *EDGE_CASE_TEXTS, "thereinto" * 30_000, "many words " * 300_000]
    assert encode_corpus(spark, model, corpus) == library.encode(
        [text or "" for text in corpus]
    )


def test_unigram_model_with_whitespace_normalization(
    spark, model_path, jumbles, tmp_path
):
    proto = ModelProto.FromString(model_path.read_bytes())
    rng = random.Random(7)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = True
    for piece in proto.pieces[259:]:
        piece.score = -rng.randrange(1, 1000)
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))

    def decode_and_score(ids):
        return library.decode(ids), sum(map(library.get_score, ids))

    actual = encode_corpus(spark, load_model(str(path)), jumbles)
    assert list(map(decode_and_score, actual)) == list(
        map(decode_and_score, library.encode(jumbles))
    )


@pytest.mark.parametrize(
    "rules, squeezes", [("nmt_nfkc", True), ("nmt_nfkc_cf", False)]
)
def test_model_with_precompiled_charsmap(
    spark, model_path, jumbles, tmp_path, rules, squeezes
):
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name=rules
    ).serialized_model_proto()
    charsmap = ModelProto.FromString(normalizer).normalizer_spec.precompiled_charsmap
    proto = ModelProto.FromString(model_path.read_bytes())
    proto.normalizer_spec.precompiled_charsmap = charsmap
    proto.normalizer_spec.remove_extra_whitespaces = squeezes
    path = tmp_path / "mapped.model"
    path.write_bytes(proto.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))

    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    unicode_texts = ["".join(map(chr, batch)) for batch in batched(code_points, 50)]
    # Cover rules that overlap, could match across rows, delete the whole text, or emit spaces.
    edge_cases = ["a\u0323\u0302", "\u1112\u1161\u11ab", "\uff76\uff9e", "e", "\u0301"]
    edge_cases += ["\x01", "\u3000\u00a8\n\n\ufb01\t"]
    corpus = [
        *edge_cases,
        *unicode_texts,
        *jumbles[:500],
        *EDGE_CASE_TEXTS,
        "ＡＢ ½\n" * 100_000,
    ]
    expected = library.encode([text or "" for text in corpus])
    assert encode_corpus(spark, load_model(str(path)), corpus) == expected


def test_rejects_model_without_byte_fallback(model_path, tmp_path):
    proto = ModelProto.FromString(model_path.read_bytes())
    proto.trainer_spec.byte_fallback = False
    (tmp_path / "plain.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="no byte fallback"):
        load_model(str(tmp_path / "plain.model"))


def test_decode_handles_null_control_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("hello")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [invalid_byte_id],
        [*hello_ids, -1, None, 32000],
    ]
    ids_df = create_literal_df(spark, [(ids,) for ids in id_lists], "ids array<int>")
    decoded = [text for (text,) in ids_df.select(decode("ids", model)).collect()]
    assert decoded == ["", "", "hello", "�", "hello" + " ⁇ " * 3]


def test_round_trip_flag_for_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "  a "),
        (50, "b"),
        (50, "b"),
        (51, "a▁b"),
    ]
    result = (
        tokenize(make_documents(spark, rows), model)
        .select("doc_id", "round_trip")
        .collect()
    )
    assert [tuple(row) for row in result] == [
        (doc_id, doc_id != 51) for doc_id, _ in rows
    ]
    assert tokenize(make_documents(spark, []), model).count() == 0
