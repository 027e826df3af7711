"""Tests for restoring a store from a SQL dump. All dumps, including the corrupt ones, are synthetic."""

import pytest

from reelchatter import schemas
from reelchatter.cli import main
from reelchatter.jobs import dump_restore
from reelchatter.jobs.dump_restore import (
    DUMP_ORIGINS,
    REJECTED_STATEMENTS,
    restore_dump,
)
from reelchatter.sources.catalog_store import read_catalog
from reelchatter.sources.comment_store import read_comments
from reelchatter.sources.dataset import Dataset
from tests.support import physical_plan, collect_rows, table

CATALOG_DUMP = """-- A remark; with a semicolon;
/*!40101 SET NAMES utf8mb4 */;
DROP TABLE IF EXISTS `info`;
CREATE TABLE `info` (`id` int, `title` text, `type` text, `nation` text, `popularity` text,
  `update_time` text, `introduction` text);
INSERT INTO `info` VALUES (7,'A B','动漫','无','1','2','');
"""


def build_comment_table_dump(table_name, *values_clauses):
    ddl = f"""CREATE TABLE `{table_name}` (
  `ID` int NOT NULL AUTO_INCREMENT,
  `content` text, `episode` int, `time_offset` int, `create_time` int,
  PRIMARY KEY (`id`),
  UNIQUE KEY `once` (`time_offset`,`content`(255),`episode`)
) ENGINE=InnoDB;
"""
    return ddl + "".join(
        f"INSERT INTO `{table_name}` VALUES {rows};\n" for rows in values_clauses
    )


def test_restore_preserves_content_across_file_splits(spark, tmp_path):
    literals = {
        "''": "",
        "'NULL'": "NULL",
        r"'),(9,\'x\');\n-- 🎂 '": "),(9,'x');\n-- 🎂 ",
        r"'\\n\\\n\r\0\Z\"\\'": '\\n\\\n\r\0\x1a"\\',
        "'" + r"长\n" * 50_000 + "'": "长\n" * 50_000,
    }
    rows = [f"({10 * n},{literal},1,-5,{n})" for n, literal in enumerate(literals)]
    dump_path = tmp_path / "dump.sql"
    dump_path.write_text(
        CATALOG_DUMP + build_comment_table_dump("007", ",".join(rows[:4]), rows[4]),
        "utf-8",
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        store = restore_dump(spark, str(dump_path), "info", f"{tmp_path}/store")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    expected = [
        (10 * n, "007", 1, -5, n, text) for n, text in enumerate(literals.values())
    ]
    assert collect_rows(read_comments(store), *schemas.COMMENT_COLUMNS) == expected
    assert [row[-1] for row in collect_rows(store.read(DUMP_ORIGINS))] == list(literals)
    titles = collect_rows(read_catalog(store), *schemas.CATALOG_COLUMNS)
    assert titles == [(7, "A B", "动漫", "无", "1", "2", "")]
    assert collect_rows(store.read(REJECTED_STATEMENTS)) == []


def test_renumbers_colliding_ids_and_quarantines_malformed_records(spark, tmp_path):
    dump = CATALOG_DUMP + build_comment_table_dump(
        "b", "(2,'b2',1,0,0),(1,'b1',1,0,0)", "(3,'cut off"
    )
    dump += build_comment_table_dump(
        "a", "(1,'a1',1,0,0),(2,NULL,1,0,0),(3,'x',1,0),(4,'x',1,0,2147483648)"
    )
    dump += "CREATE TABLE `c` (`id` int);\nINSERT INTO `c` VALUES (1);\nINSERT INTO `d` VALUES (1);"
    (tmp_path / "dump.sql").write_text(dump, "utf-8", newline="\r\n")
    main(
        [
            "restore-dump",
            f"{tmp_path}/dump.sql",
            "info",
            f"{tmp_path}/store",
            "--folders",
            "2",
        ]
    )

    store = Dataset(spark, f"{tmp_path}/store")
    assert collect_rows(read_comments(store), "id", "content") == [
        (1, "a1"),
        (2, "b1"),
        (3, "b2"),
    ]
    assert collect_rows(store.read(DUMP_ORIGINS), "id", "source_id") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert collect_rows(store.read(REJECTED_STATEMENTS), "table", "reject_reason") == [
        ("a", "bad_value"),
        ("a", "bad_value"),
        ("a", "wrong_value_count"),
        ("b", "unreadable_statement"),
        ("c", "missing_columns"),
        ("d", "undeclared_table"),
    ]
    with pytest.raises(ValueError, match="no table titles"):
        restore_dump(spark, f"{tmp_path}/dump.sql", "titles", f"{tmp_path}/other")


def test_reads_raw_literals_without_shuffling_comments(spark, tmp_path):
    literals = ["''", "'plain \" 🎂'", r"'\"'", r"'\q'", r"'a\nb\\'"]
    rows = ",".join(f"({n},{literal},1,0,0)" for n, literal in enumerate(literals))
    (tmp_path / "dump.sql").write_text(
        CATALOG_DUMP + build_comment_table_dump("a", rows), "utf-8"
    )
    store = restore_dump(spark, f"{tmp_path}/dump.sql", "info", f"{tmp_path}/store")
    restored_df = dump_restore.read_with_raw_content(store)
    assert "Exchange hashpartitioning" not in physical_plan(restored_df)
    assert collect_rows(restored_df, "id", "raw_content") == list(enumerate(literals))
    assert collect_rows(store.read(DUMP_ORIGINS), "id", "raw_content") == list(
        enumerate(literals)
    )


@pytest.mark.parametrize("again", [[], [63], [-1], [-(2**63)]])
def test_distinguishes_duplicate_ids_from_adjacent_ids(spark, again):
    ids = [*range(-65, 130), 2**63 - 1, -(2**63), *again]
    assert dump_restore._has_duplicate_ids(table(spark, "id bigint", zip(ids))) == bool(
        again
    )
