from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cellcohort import MissingTableError, Store
from cellcohort.model import Table
from cellcohort.runtime import get_shared_folder, create_small_dataframe, staged
from cellcohort.sources import store as store_module
from cellcohort.sources.versions import VersionedFolder
from tests.support import tuples

PRICES = Table("prices", "item string, price bigint", ("item",))
SALES = Table("sales", PRICES.schema)


def make_prices_df(spark, **prices: int | None):
    """Build a DataFrame with one row per item. A price of ``None`` marks the item as deleted."""
    rows = [(item, price, price is None) for item, price in prices.items()]
    return create_small_dataframe(
        spark, rows, f"{PRICES.schema}, is_removed boolean"
    ).coalesce(1)


def test_upserts_update_insert_and_delete_rows_and_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 3)
    expected = {}
    changes = [
        {"a": 1, "z": None},
        {"a": 2, "b": 5},
        {"a": None},
        {"a": 3, "b": None},
        {"c": 7},
    ]
    for change in changes:
        Store(spark, tmp_path).commit(upsert={PRICES: make_prices_df(spark, **change)})
        expected = {item: price for item, price in (expected | change).items() if price}
        assert sorted(tuples(Store(spark, tmp_path).read(PRICES))) == sorted(
            expected.items()
        )
    suffixes = [path.suffix for path in sorted(tmp_path.glob("v*/prices.*"))]
    assert suffixes == [".parquet", ".changes", ".changes", ".changes", ".parquet"]


def test_small_upserts_are_compacted_without_rewriting_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    store, expected = Store(spark, tmp_path), {f"k{n}": n + 1 for n in range(3000)}
    store.commit(replace={PRICES: make_prices_df(spark, **expected)})
    for step in range(10):
        change = {f"k{step}": None, f"k{step % 3}": step or None, f"new{step}": 1}
        store.commit(upsert={PRICES: make_prices_df(spark, **change)})
        expected |= change
    assert dict(tuples(store.read(PRICES))) == {
        k: price for k, price in expected.items() if price
    }
    tiers = [
        path.suffix.removeprefix(".changes")
        for path in sorted(tmp_path.glob("v*/prices.*"))
    ]
    assert tiers == [".parquet", "", "", "1", "", "", "1", "", "", "2", ""]
    assert len({Path(path).parent for path in store.read(PRICES).inputFiles()}) == 3


@pytest.mark.parametrize("keys_in_filter", [0, 100])
def test_find_handles_edge_case_keys(spark, tmp_path, monkeypatch, keys_in_filter):
    monkeypatch.setattr(store_module, "MAX_KEYS_IN_FILTER", keys_in_filter)
    special_keys = ["it's", "back\\", "\\%", "${java:version}", "two\nlines", ""]
    store = Store(spark, tmp_path)
    store.commit(
        replace={
            PRICES: make_prices_df(
                spark, **dict.fromkeys([*special_keys, "other", "gone"], 1)
            )
        }
    )
    store.commit(upsert={PRICES: make_prices_df(spark, gone=None)})
    keys_df = create_small_dataframe(
        spark,
        [(key,) for key in [*special_keys, *special_keys, None, "gone"]],
        "item string",
    )
    assert sorted(tuples(store.find(PRICES, keys_df))) == [
        (key, 1) for key in sorted(special_keys)
    ]


def test_table_without_key_is_append_only_and_never_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 1)
    store = Store(spark, tmp_path)
    for price in (1, 1, 2):
        store.commit(upsert={SALES: make_prices_df(spark, a=price)})
    assert sorted(tuples(store.read(SALES))) == [("a", 1), ("a", 1), ("a", 2)]
    assert len(store.read(SALES).inputFiles()) == 3


def test_failed_commit_exposes_no_partial_writes_and_next_commit_succeeds(
    spark, tmp_path
):
    Store(spark, tmp_path).commit(replace={PRICES: make_prices_df(spark, a=1)})

    def fail_write(path: str) -> None:
        raise OSError(f"cannot write {path}")

    with pytest.raises(OSError, match="cannot write"):
        VersionedFolder(spark, tmp_path).commit(
            {
                "prices.parquet": make_prices_df(spark, a=2).write.parquet,
                "sales.parquet": fail_write,
            }
        )
    assert tuples(Store(spark, tmp_path).read(PRICES)) == [("a", 1)]
    Store(spark, tmp_path).commit(replace={PRICES: make_prices_df(spark, b=3)})
    assert tuples(Store(spark, tmp_path).read(PRICES)) == [("b", 3)]


def test_commit_preserves_other_files_and_tables(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    make_prices_df(spark, a=1).write.parquet(str(tmp_path / "prices.parquet"))
    paths_before = set(tmp_path.rglob("*"))
    store = Store(spark, tmp_path)
    store.commit(replace={SALES: make_prices_df(spark, b=2)})
    assert tuples(store.read(PRICES)) == [("a", 1)]
    store.commit(replace={PRICES: make_prices_df(spark, c=3)})
    assert paths_before < set(tmp_path.rglob("*"))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="no table 'prices' in .*nowhere"):
        Store(spark, tmp_path / "nowhere").read(PRICES)


def test_staged_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with staged(make_prices_df(spark, a=1)) as staged_df:
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert Path(urlparse(get_shared_folder(spark)).path) in staging_dir.parents
        assert staging_dir.exists()
    assert not staging_dir.exists()


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
