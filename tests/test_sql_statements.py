"""Jobs whose result plain SQL can state, compared with DuckDB running that
SQL over the same Parquet tables."""

import duckdb
import pytest
from landing_data import write_tables

from xmlyard.plans import landing


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW landed_files AS SELECT * FROM read_parquet('{folder}/landed_files.parquet/*.parquet')"
                if not folder.endswith("sf0.001") else
                f"CREATE VIEW landed_files AS SELECT * FROM read_parquet('{folder}/landed_files.parquet')")
    return con.sql(sql).fetchall()


@pytest.fixture(scope="module", params=["made_up", "sf0.001"])
def folder(request, spark, tmp_path_factory, data_dir):
    if request.param == "sf0.001":
        return f"{data_dir}/sf0.001"
    path = str(tmp_path_factory.mktemp("landing"))
    write_tables(spark, path)
    return path


def test_file_tree_matches_sql(spark, folder):
    got = sorted((r.path, r.is_dir, r.length) for r in landing.scan_file_tree(spark, folder).collect())
    expected = sorted((r[0], r[1], r[2]) for r in duck(folder, landing.FILE_TREE_SQL))
    assert got == expected


def test_file_kinds_match_sql(spark, folder):
    got = sorted(tuple(r) for r in landing.classify_files(spark, folder).collect())
    expected = sorted(tuple(r) for r in duck(folder, landing.FILE_KINDS_SQL))
    assert got == expected


def messages_duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW xml_messages AS SELECT * FROM read_parquet('{folder}/xml_messages.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_decoded_messages_match_sql(spark, data_dir, scale):
    from xmlyard.plans import messages

    folder = f"{data_dir}/{scale}"
    got = sorted((r.msg_id, r.revision, r.decoded) for r in messages.decode_entities(spark, folder).collect())
    expected = sorted((r[0], r[1], r[3]) for r in messages_duck(folder, messages.DECODED_MESSAGES_SQL))
    assert got == expected


def test_csv_roundtrip_matches_sql(spark, data_dir):
    from xmlyard.plans import outputs

    folder = f"{data_dir}/sf0.001"
    got = sorted(tuple(r) for r in outputs.write_csv_roundtrip(spark, folder).collect())
    assert got == sorted(tuple(r) for r in messages_duck(folder, outputs.CSV_ROUNDTRIP_SQL))
