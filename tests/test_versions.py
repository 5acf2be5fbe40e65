"""Version commits are atomic and idempotent, and committed versions are immutable."""

from pathlib import Path

import pytest

from innledger import Changes, Hotel, Store, open_tables
from innledger.session import run_concurrently
from innledger.sources import scratch, versions
from innledger.sources.versions import PendingVersion
from tests.support import make_dataframe, tuples, write_input_tables


@pytest.fixture
def hotel(spark, tmp_path):
    rooms = [{"room_id": n, "status": "Available"} for n in (1, 2)]
    return Hotel.from_folder(spark, write_input_tables(tmp_path, room=rooms))


def make_room_status_job(room_id, status):
    def job(hotel):
        return Changes(
            upserted={
                "room": make_dataframe(
                    hotel.spark, "room", [{"room_id": room_id, "status": status}]
                )
            },
            appended={
                "guest": make_dataframe(hotel.spark, "guest", [{"full_name": status}])
            },
        )

    return job


def collect_room_statuses(hotel):
    return [status for _, status in tuples(hotel["room"], "room_id", "status")]


def test_commits_are_atomic_for_readers(spark, hotel, tmp_path, stopping):
    store = Store(spark, str(tmp_path / "a store"))
    first_version = store.run("first", hotel, make_room_status_job(1, "Occupied"))
    with stopping(tmp_path / "a store", version=2):
        store.run("second", first_version.hotel, make_room_status_job(2, "Maintenance"))
    snapshot = open_tables(spark, store.root)
    assert (collect_room_statuses(snapshot), snapshot["guest"].count()) == (
        ["Occupied", "Available"],
        1,
    )

    store.run("second", first_version.hotel, make_room_status_job(2, "Maintenance"))
    snapshot = open_tables(spark, store.root)
    assert (collect_room_statuses(snapshot), snapshot["guest"].count()) == (
        ["Occupied", "Maintenance"],
        2,
    )
    assert collect_room_statuses(store.version(1).hotel) == ["Occupied", "Available"]
    assert collect_room_statuses(hotel) == ["Available", "Available"]
    assert (
        store.run("first", snapshot, make_room_status_job(1, "Available")).number == 1
    )


def test_conflicting_commit_fails_and_is_not_recorded(spark, hotel, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    slow_writer = PendingVersion(store, "slow")
    store.run("fast", hotel, lambda _: Changes())
    with pytest.raises(FileExistsError):
        slow_writer.commit(hotel, Changes())
    assert store.find("slow") is None


def test_patches_and_appended_folders_are_compacted_when_over_limit(
    spark, hotel, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_FOLDERS", 3)
    monkeypatch.setattr(versions, "MAX_PATCHES", 2)
    store = Store(spark, str(tmp_path / "store"))
    layouts = []
    for room_id, status in [(1, "a"), (1, "b"), (3, "c"), (2, "d")]:
        version = store.run(
            None, store.current(hotel), make_room_status_job(room_id, status)
        )
        assert status in collect_room_statuses(store.latest().hotel)
        layouts.append(
            (len(version.tables["room"].patches), len(version.tables["guest"].paths))
        )
    assert layouts == [(1, 2), (2, 3), (0, 1), (1, 2)]
    assert (collect_room_statuses(version.hotel), version.hotel["guest"].count()) == (
        ["b", "d", "c"],
        4,
    )


def test_deleted_key_can_be_reinserted_and_empty_change_adds_no_patch(
    spark, hotel, tmp_path
):
    store = Store(spark, str(tmp_path / "store"))
    room_rows = {
        "room": make_dataframe(spark, "room", [{"room_id": 1, "status": "rebuilt"}])
    }
    no_rows = {"room": make_dataframe(spark, "room", [])}
    changesets = [
        Changes(deleted=room_rows),
        Changes(appended=room_rows),
        Changes(deleted=no_rows),
    ]
    committed = [
        store.run(None, store.current(hotel), lambda _, changes=changes: changes)
        for changes in changesets
    ]
    assert [collect_room_statuses(version.hotel)[0] for version in committed] == [
        "Available",
        "rebuilt",
        "rebuilt",
    ]
    assert committed[2].tables == committed[1].tables


def test_scratch_data_is_written_to_shared_folder(spark):
    [file, *_] = scratch.written(spark.range(3)).inputFiles()
    shared_folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert Path(file.removeprefix("file:")).is_relative_to(shared_folder)


def test_run_cleans_up_only_its_own_scratch_tables(spark, hotel, tmp_path):
    existing_df = scratch.written(spark.range(3))
    scratch_files = []

    def job(_):
        [scratch_df] = run_concurrently(spark, lambda: scratch.written(existing_df))
        scratch_files.extend(scratch_df.inputFiles())
        return Changes(outputs={"results": scratch_df})

    version = Store(spark, str(tmp_path / "store")).run(None, hotel, job)
    assert scratch_files and not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_files
    )
    assert version.results.count() == existing_df.count() == 3


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.innledger.notSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_scratch_folder(spark)


def test_payments_can_be_deleted_by_primary_key_only(spark, tmp_path):
    payment_rows = [{"payment_id": n, "invoice_id": 10 - n} for n in (1, 2)]
    hotel = Hotel.from_folder(spark, write_input_tables(tmp_path, payment=payment_rows))
    changes = Changes(
        deleted={"payment": hotel.ids("payment").filter("payment_id = 1")}
    )
    version = Store(spark, str(tmp_path / "store")).run(
        "delete", hotel, lambda _: changes
    )
    assert tuples(version.hotel["payment"], "payment_id", "invoice_id") == [(2, 8)]
