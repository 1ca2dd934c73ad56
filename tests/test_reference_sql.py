"""Each exactly-defined query equals its reference SQL run by DuckDB.

Runs on the smallest scale and on the odd-rows folder (NULLs, repeated rows
and repeated keys).
"""

import duckdb
import pytest

from conftest import data_dir, multiset
from playmart.plans import publish, reference_sql as ref
from playmart.sources.schemas import RAW_SCHEMAS
from playmart.sources.tables import table_path


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_enrich_tracks_written_table(spark, scale):
    folder = data_dir(scale)
    got = publish.enrich_tracks(spark, folder)
    assert got.select("loaded_at").distinct().count() == 1
    want = duck(folder).execute(ref.ENRICHED_TRACKS).fetchall()
    assert multiset(got.drop("loaded_at").collect()) == multiset(want)


def test_star_schema_tables_as_written(spark):
    from playmart.workspace import layer_path, workspace

    folder = data_dir("sf0.001")
    report = {r.table_name: r.rows for r in publish.build_star_schema(spark, folder).collect()}
    base = workspace(spark, folder)
    con = duck(folder)
    for name, sql in (("dim_track", ref.DIM_TRACK), ("dim_artist", ref.DIM_ARTIST), ("dim_date", ref.DIM_DATE),
                      ("dim_platform", ref.DIM_PLATFORM), ("fact_streams", ref.FACT_STREAMS)):
        written = spark.read.parquet(layer_path(base, "marts", name)).collect()
        assert report[name] == len(written)
        assert multiset(written) == multiset(con.execute(sql).fetchall())
