"""Batches are written directly to the landing directory just before the run that reads them."""

from pathlib import Path

import pytest

from strata.jobs import payments
from strata.plans.payment_streams import watermarked_window_sums
from strata.sources.landing import land_lines, one_by_one, split_after_batch


def test_batches_are_not_copied_before_their_run(
    spark, odd_feed_folder, tmp_path, monkeypatch
):
    batch_dirs_per_run = []

    def record_batch_dirs(spark, landing, *_):
        batch_dirs_per_run.append(set(Path(landing).glob("batch_num=*")))
        assert set(tmp_path.rglob("batch_num=*")) == batch_dirs_per_run[-1]

    monkeypatch.setattr(payments, "close_spend_windows", record_batch_dirs)
    monkeypatch.setattr("strata.workspace._shared_folder", lambda spark: str(tmp_path))
    watermarked_window_sums(spark, odd_feed_folder)
    assert len(batch_dirs_per_run) > 1
    assert [len(dirs) for dirs in batch_dirs_per_run] == list(
        range(1, len(batch_dirs_per_run) + 1)
    )
    assert not list(tmp_path.iterdir())


def test_null_batch_num_is_rejected(frame, target):
    feed_df = frame("raw_line string, batch_num int", ("a", 1), ("b", None))
    for func in (
        one_by_one,
        lambda df: split_after_batch(df, 1),
        lambda df: land_lines(df, target),
    ):
        with pytest.raises(ValueError, match="no batch_num"):
            func(feed_df)
