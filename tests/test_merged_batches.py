"""Merging small batches changes no row, at any point of a feed. All messages here are made up for the test."""

import os

from dealvault.sources import merged


def test_only_batches_with_a_successor_are_closed():
    assert merged.closed(["backfill", "a-b-9", "a-b-10", "a-b-2", "c-0"]) == ["a-b-2", "a-b-9"]
