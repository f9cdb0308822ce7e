"""Tests for versioned tables, the posting store and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tests.support.tables import (
    BASE_URL,
    PROFILE,
    time_at,
    make_card,
    make_document,
    frame,
    collect_rows,
)
from vacansift.operators.cards import accepted_cards, validate_cards
from vacansift.operators.relational import aggregate, with_columns
from vacansift.sources.files import Folder
from vacansift.sources.repeats import filter_unseen_records
from vacansift.sources.scratch import create_scratch_dir, shared_folder, temporary_table
from vacansift.sources.store import PostingStore
from vacansift.sources.versioned import Table, batch_label


def collect_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_missing_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert Table(spark, f"{tmp_path}/none", "id bigint").read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/none").read()


def test_replace_can_read_from_same_table_and_retains_old_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(3))
    table.append(spark.range(3, 5))
    table.replace(table.read().filter("id > 1"))

    assert collect_ids(Table(spark, str(tmp_path)).read()) == [2, 3, 4]
    assert [Path(folder).is_dir() for folder in table.superseded_folders()] == [
        True,
        True,
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))

    with pytest.raises(Exception, match="disk gone"):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('disk gone'), id) AS id"
            ),
            "second",
        )

    assert collect_ids(Table(spark, str(tmp_path)).read()) == [0, 1, 2]
    table.replace(spark.range(1), "second")
    assert collect_ids(table.read()) == [0]


def test_replace_fails_after_concurrent_append_without_losing_data(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    stale_df = table.read()
    Table(spark, str(tmp_path)).append(spark.range(1, 2))

    with pytest.raises(FileExistsError):
        table.replace(stale_df)

    assert collect_ids(table.read()) == [0, 1]


def test_labelled_write_is_idempotent(spark, tmp_path):
    for label, df in [
        ("a", spark.range(1)),
        ("b", spark.range(1, 2)),
        ("b", spark.range(9)),
    ]:
        Table(spark, str(tmp_path)).append(df, label)

    assert collect_ids(Table(spark, str(tmp_path)).read()) == [0, 1]
    assert collect_ids(Table(spark, str(tmp_path)).read(before="b")) == [0]


def test_keyed_table_compacts_automatically(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), fold=lambda df: aggregate(df, ["id"], n="sum(n)")
    )
    for batch_id in range(12):
        table.append(
            with_columns(spark.range(0, 2, numPartitions=1), n="1L"),
            f"batch-{batch_id}",
        )

    assert sorted(map(tuple, table.read().collect())) == [(0, 12), (1, 12)]
    assert len(table.live_folders()) == 2
    assert table.has("batch-0")


@pytest.fixture
def opened(monkeypatch):
    """Record the names of the commit files read during a test."""
    file_names = []

    def read_text_spy(folder, name, read_text=Folder.read_text):
        file_names.append(name)
        return read_text(folder, name)

    monkeypatch.setattr(Folder, "read_text", read_text_spy)
    return file_names


def test_opening_table_reads_only_commits_since_last_replace(spark, tmp_path, opened):
    writer = Table(spark, str(tmp_path))
    reader = Table(spark, str(tmp_path))
    for batch_id in range(21):
        write = writer.replace if batch_id == 19 else writer.append
        write(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            batch_label("feed", batch_id),
        )

    assert collect_ids(reader.read()) == [19, 20]
    assert [
        reader.has(batch_label("feed", batch_id)) for batch_id in (0, 20, 21, 100)
    ] == [True, True, False, False]
    assert (
        len(opened),
        len(reader.last_commit().labels),
        reader.has(batch_label("other", 0)),
    ) == (2, 1, False)


def test_deduplication_lookback_is_bounded_by_batch_dates(spark, tmp_path, opened):
    def process_batch(*days):
        seen_keys_table = Table(spark, str(tmp_path), "page_id bigint, card_pos int")
        cards = frame(
            spark,
            "raw_cards",
            [make_card(day, captured_at=time_at(days=day)) for day in days],
        )
        opened.clear()
        unseen_df, commit_metadata = filter_unseen_records(cards, seen_keys_table)
        seen_keys_table.append(unseen_df, notes=commit_metadata)
        return [row.page_id for row in unseen_df.collect()], len(opened)

    assert [process_batch(day) for day in (1, 3, 4, 5)] == [
        ([1], 0),
        ([3], 1),
        ([4], 1),
        ([5], 1),
    ]
    assert [process_batch(1, 2), process_batch(5, 6)] == [([2], 4), ([6], 3)]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "première"


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
    assert shared_folder(spark).removeprefix("file:") in create_scratch_dir(
        spark, "test"
    )


def test_temporary_table_is_deleted_on_exit(spark):
    with temporary_table(spark.range(3)) as df:
        files = [Path(urlsplit(uri).path) for uri in df.inputFiles()]
        assert collect_ids(df) == [0, 1, 2]
    assert files
    assert not any(file.exists() for file in files)


class TestPostingStore:
    @pytest.fixture
    def store(self, spark, tmp_path):
        store = PostingStore(spark, f"{tmp_path}/store")
        documents = [
            make_document(
                1, salary="old", captured_at=time_at(minutes=5), review_note="checked"
            ),
            make_document(
                0,
                job_link=f"{BASE_URL}/p/1",
                captured_at=time_at(minutes=5),
                review_note="racing copy",
            ),
            make_document(2, salary="other"),
        ]
        store.import_documents(
            with_columns(
                frame(spark, "stored_postings", documents), **{"team tag": "'north'"}
            )
        )
        return store

    @pytest.fixture
    def postings(self, spark):
        profiles = frame(spark, "site_profiles", [PROFILE])
        return lambda *cards: accepted_cards(
            validate_cards(frame(spark, "raw_cards", list(cards)), profiles)
        )

    @staticmethod
    def column(store, name) -> dict:
        return {
            row["job_link"].removeprefix(BASE_URL): row[name]
            for row in collect_rows(store.read())
        }

    def test_missing_store_reads_as_empty_and_supports_merge(
        self, spark, tmp_path, postings
    ):
        store = PostingStore(spark, f"{tmp_path}/new")
        assert store.read().collect() == []
        assert [
            row.action for row in store.merge(postings(make_card()), "cards").collect()
        ] == ["inserted"]

    @pytest.mark.parametrize("write", [PostingStore.upsert, PostingStore.merge])
    def test_nulls_overwrite_values_and_extra_columns_are_preserved(
        self, store, postings, write
    ):
        write(
            store,
            postings(make_card(5, salary=None), make_card(6, href="/p/3")),
            "cards",
        )

        assert self.column(store, "salary") == {
            "/p/1": None,
            "/p/2": "other",
            "/p/3": "$20 hourly",
        }
        assert self.column(store, "review_note") == {
            "/p/1": "checked",
            "/p/2": None,
            "/p/3": None,
        }
        assert self.column(store, "team tag") == {
            "/p/1": "north",
            "/p/2": "north",
            "/p/3": None,
        }

    @pytest.mark.parametrize("write", [PostingStore.upsert, PostingStore.merge])
    def test_ignores_older_and_invalid_cards(self, store, postings, write):
        write(
            store,
            postings(
                make_card(4, salary="older"), make_card(9, salary="invalid", title=None)
            ),
            "cards",
        )
        assert self.column(store, "salary") == {"/p/1": "old", "/p/2": "other"}

    def test_ignores_late_card_after_compaction(self, store, postings):
        store.upsert(postings(make_card(8, 1, salary="latest")), "cards")
        store.table.compact()
        store.upsert(postings(make_card(8, 0, salary="late")), "cards")
        assert self.column(store, "salary")["/p/1"] == "latest"

    def test_reprocessed_card_overwrites_previous_values(self, store, postings):
        store.upsert(postings(make_card(8, title="z cook", salary="z")), "cards")
        store.upsert(postings(make_card(8, title="a cook", salary="a")), "cards")
        assert (
            self.column(store, "title")["/p/1"],
            self.column(store, "salary")["/p/1"],
        ) == ("a cook", "a")
