"""Outbound files on made-up members, and the files of one published feed read back."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from spanwright.sources.sinks import claim

REF = dt.date(2026, 9, 1)
JAN, MAY = dt.date(2026, 1, 1), dt.date(2026, 5, 31)


def check_envelopes(text: str) -> list[int]:
    """Members per transaction of one interchange, whose stated counts must be true."""
    segments = [s.strip().split("*") for s in text.split("~")[:-1]]
    assert [segments[0][0], segments[1][0], segments[-2][0], segments[-1][0]] == ["ISA", "GS", "GE", "IEA"]
    assert segments[0][13] == segments[-1][2] and len("*".join(segments[0])) == 105
    starts = [i for i, s in enumerate(segments) if s[0] == "ST"]
    ends = [i for i, s in enumerate(segments) if s[0] == "SE"]
    assert int(segments[-2][1]) == len(starts) == len(ends)
    for a, b in zip(starts, ends):
        assert segments[b][1:] == [str(b - a + 1), segments[a][2]]
    return [sum(s[0] == "INS" for s in segments[a:b]) for a, b in zip(starts, ends)]


def test_only_one_thread_claims_a_file(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for i in range(20):
            got = list(pool.map(lambda _: claim(spark, f"{tmp_path}/{i}"), range(8)))
            assert sorted(got) == [False] * 7 + [True]
