"""Test that sequence packing preserves all tokens, minimizes padding and balances training steps."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from freightmart.llm import jobs, tokens
from freightmart.llm.packing import pack_documents, pack_pool
from freightmart.llm.tokens import Encoder, WordEncoder, get_tokenizer_path
from tests.llm import support

WORD_TOKENIZER = "word_bpe_49k.json"


def encode_texts(
    texts: list[str | None], tokenizer_name: str = WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def group_rows(rows: list[dict], group_key: str, sort_key: str) -> list[list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return list(groups.values())


def assert_contiguous(pieces: list[dict], offset_key: str) -> None:
    ends = np.cumsum([piece["length"] for piece in pieces]).tolist()
    assert [piece[offset_key] for piece in pieces] == [0, *ends[:-1]]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 200), max_size=80), st.lists(st.integers(1, 64), min_size=1)
)
def test_pack_pool_packs_each_token_once_and_pads_at_most_one_window(lengths, tiers):
    windows = pack_pool(lengths, tiers)
    packed_tokens = [
        (piece.document, piece.start + n)
        for window in windows
        for piece in window.pieces
        for n in range(piece.length)
    ]
    assert sorted(packed_tokens) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    assert all(window.tier in tiers and window.gap >= 0 for window in windows)
    assert sum(window.gap > 0 for window in windows) <= 1


def test_long_windows_are_filled_from_shorter_tiers():
    windows = pack_pool([13, 3, 4, 4, 2, 2], tiers=[4, 16])
    layout = [
        (window.tier, [piece.length for piece in window.pieces]) for window in windows
    ]
    assert layout == [(16, [13, 3]), (4, [4]), (4, [4]), (4, [2, 2])]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 50)
    rng = Random(1)
    alphabet = "aB'sll 1.\n\t\u0301\u00a0\u2028Σİé漢<|>~!,"
    texts = support.EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=30)) for _ in range(300)
    ]
    encoder = (WordEncoder if name == WORD_TOKENIZER else Encoder)(
        get_tokenizer_path(name)
    )
    latin_texts = [
        f"a{chr(codepoint)}b {chr(codepoint)}, b{chr(codepoint)}!"
        for codepoint in range(0x260)
    ]
    for batch in ([""], latin_texts, texts, texts):
        assert encoder.encode(pa.array(batch)).to_pylist() == encode_texts(batch, name)


def test_edge_case_rows_can_be_reconstructed_from_pieces(spark):
    rows = support.make_edge_case_rows()
    docs_df = support.with_conflicting_columns(support.documents(spark, rows))
    encoder = WordEncoder(get_tokenizer_path(WORD_TOKENIZER))
    packed = pack_documents(
        docs_df, encoder, 1, tiers=(16, 64, 256), devices=4, pool_tokens=500
    )
    pieces = support.listed(packed.pieces)

    reconstructed = Counter()
    for doc_pieces in group_rows(pieces, "row_id", "start"):
        assert_contiguous(doc_pieces, "start")
        ids = np.frombuffer(
            b"".join(piece["ids"] for piece in doc_pieces), "<u4"
        ).tolist()
        assert {piece["doc_tokens"] for piece in doc_pieces} == {len(ids)}
        reconstructed[doc_pieces[0]["doc_id"], *ids] += 1
    expected = encode_texts([row["text"] for row in rows])
    assert reconstructed == Counter(
        (row["doc_id"], *ids, 1) for row, ids in zip(rows, expected)
    )

    sequences = support.listed(packed.sequences)
    assert len(sequences) == len(group_rows(pieces, "sequence_id", "offset"))
    steps = group_rows(sequences, "step_id", "device")
    assert all(
        [seq["device"] for seq in step] == list(range(len(step))) for step in steps
    )
    assert all(len({seq["tier"] for seq in step}) == 1 for step in steps)
    assert sum(len(step) < 4 for step in steps) <= 3
    sorted_sequences = sorted(
        sequences, key=lambda seq: (seq["step_id"], seq["device"])
    )
    costs = [(seq["tier"], seq["attention_cost"]) for seq in sorted_sequences]
    assert costs == sorted(costs)


def test_sample_is_fully_packed_with_minimal_padding(spark, sample_data):
    rows = support.read_sample_rows(sample_data / "sf0.001")
    encoded = encode_texts([row["text"] for row in rows])
    ids_by_doc = {
        row["doc_id"]: np.array([*ids, 1], "<u4") for row, ids in zip(rows, encoded)
    }
    pieces = support.listed(jobs.pack_sequences(spark, str(sample_data / "sf0.001")))

    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, ids_by_doc.values())
    )
    for piece in pieces:
        expected_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(expected_ids.tobytes())
    sequences = group_rows(pieces, "sequence_id", "offset")
    for sequence in sequences:
        assert_contiguous(sequence, "offset")
    length_counts = Counter(
        sum(piece["length"] for piece in sequence) for sequence in sequences
    )
    assert length_counts[2048] and length_counts[1024]
    assert (
        length_counts[2048] + length_counts[1024] + length_counts[512]
        >= len(sequences) - 1
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert jobs.pack_sequences(spark, support.write_corpus(tmp_path, [])).count() == 0
