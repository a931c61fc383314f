import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_edge_case_rows, documents, encode_with_library, prose
from tests.support import collect_rows
from tillstream.llm import simple8b
from tillstream.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from tillstream.llm.token_files import read_token_files, write_token_files
from tillstream.session import settings_applied

ROWS = make_edge_case_rows() + [
    (100 + 7 * seed % 90, prose(seed, 9 * seed)) for seed in range(90)
]
RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 300)), max_size=8)


@settings(max_examples=300, deadline=None, database=None)
@given(
    RUNS, st.sampled_from([1, 7, 250, 1024]), st.integers(0, 900), st.integers(0, 900)
)
def test_simple8b_round_trips_full_and_partial_ranges(runs, block_size, start, stop):
    rng = np.random.default_rng(start)
    parts = [rng.integers(0, 2**bits, length) for bits, length in runs]
    ids = np.concatenate([np.zeros(0, np.int64), *parts])
    payload = simple8b.encode(ids, block_size)
    assert simple8b.decode(payload).tolist() == ids.tolist()
    assert simple8b.decode(payload, start, stop).tolist() == ids[start:stop].tolist()


def test_simple8b_payload_layout_with_escaped_value():
    ids = [0] * 240 + [1, 2] * 14 + [70_000, 2]
    two_bit_word = 3 << 60 | sum(
        min(token_id, 3) << 2 * i for i, token_id in enumerate(ids[240:])
    )
    header = struct.pack("<8s4I", b"SIMPLE8B", 270, 1024, 3, 4)
    offsets = struct.pack("<4I", 0, 0, 2, 1)
    body = struct.pack("<2QI", 0, two_bit_word, 70_000)
    assert simple8b.encode(np.array(ids)) == header + offsets + body


def test_simple8b_rejects_out_of_range_ids_and_invalid_payloads():
    for ids in ([-1], [2**32]):
        with pytest.raises(ValueError, match="32-bit"):
            simple8b.encode(np.array(ids))
    with pytest.raises(ValueError, match="not a Simple-8b"):
        simple8b.decode(b"x" * 100)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "store"
    docs = documents(spark, ROWS, "file", "text_hash", "payload")
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs, str(path), resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
        )
    assert len(list(path.glob("segments/*.parquet"))) > 3
    return str(path)


def test_token_stream_is_contiguous_and_ordered_by_doc_id(spark, store):
    expected, start = [], 0
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is not None, row[0])):
        ids = [*encode_with_library(WORD_TOKENIZER, text), 1]
        expected.append((doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert collect_rows(read_token_files(spark, store).orderBy("start")) == expected


@pytest.mark.parametrize("between", [(-2, 3), (120, 150), (20, 30)])
def test_doc_id_range_read_matches_filtered_full_read(spark, store, between):
    full_df = read_token_files(spark, store)
    expected = collect_rows(full_df.filter(full_df["doc_id"].between(*between)))
    assert sorted(collect_rows(read_token_files(spark, store, between))) == sorted(
        expected
    )


def test_empty_input_produces_empty_token_stream(spark, tmp_path):
    path = str(tmp_path / "store")
    write_token_files(
        documents(spark, []), path, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    assert read_token_files(spark, path).count() == 0
