"""Tests that independent pipeline steps run concurrently."""

from threading import Barrier

from tallycast.operators import features
from tallycast.plans import preprocess
from tallycast.sources.sheet_files import SheetFile
from tests import small_election
from tests.helpers import assert_rows


def patch_with_barrier(monkeypatch, *targets):
    """Patch each (owner, name) target to wait on a shared barrier, so sequential calls time out."""
    barrier = Barrier(len(targets), timeout=30)

    def with_barrier(func):
        def wrapper(*args, **kwargs):
            barrier.wait()
            return func(*args, **kwargs)

        return wrapper

    for owner, name in targets:
        monkeypatch.setattr(owner, name, with_barrier(getattr(owner, name)))


def test_party_profiles_and_candidacies_are_built_concurrently(
    results, party_groups, monkeypatch
):
    patch_with_barrier(
        monkeypatch, (features, "_candidacies"), (features, "party_profiles")
    )
    features_df = features.build_features(results, party_groups)
    seats = features_df.select("party", "party_seats_won_cur").distinct()
    assert_rows(seats, [("Blue", 3), ("Green", 0), ("Red", 1)])


def test_line_audit_and_results_write_run_concurrently(spark, tmp_path, monkeypatch):
    patch_with_barrier(
        monkeypatch, (preprocess, "write_results"), (preprocess, "sheet_line_audit")
    )
    (tmp_path / "2016.csv").write_text(small_election.PAIR_SHEET)
    files = [SheetFile(str(tmp_path / "2016.csv"), 2016, "pair")]
    output = preprocess.preprocess_files(spark, files, str(tmp_path / "out"))
    assert_rows(output.table, [row for row in small_election.RESULTS if row[1] == 2016])
    assert_rows(output.reports["line_audit"], [(1, 5, 1, 1, 0, 3, 8)])
