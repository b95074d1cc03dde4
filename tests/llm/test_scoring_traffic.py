"""Tests for the requests sent to language model shards during scoring, using synthetic texts."""

import numpy as np
import pyarrow as pa

from tillsight.llm.kneser_ney import _build_shard_requests
from tillsight.llm.ngram_counts import Vocabulary


def test_document_keys_are_sent_once_regardless_of_shard_count():
    texts = [
        " ".join(f"w{multiplier * index}" for index in range(100))
        for multiplier in range(1, 51)
    ]
    batch = pa.record_batch(
        {"key": np.arange(50), "language": np.zeros(50, np.int32), "text": texts}
    )
    requests = _build_shard_requests(
        batch, Vocabulary(np.empty(0, np.int64), np.array([[1, 1]]), 1, 20)
    )
    assert (
        len(requests) == 20
        and b"".join(requests["keys"].to_pylist()) == np.arange(50).tobytes()
    )
