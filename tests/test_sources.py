"""Landing files: both JSON layouts, dirty records, the writer's round trip and the file count."""

import math
import os

from kiln.sources import fs
from kiln.sources.small_files import _read_piece, read_folder
from kiln.schemas import EVENT_SCHEMA


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_local_files_are_counted_without_listing_them_at_once(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "landing +%20")
    _write(f"{root}/single/a.json", "{}")
    _write(f"{root}/single/deep/er/b.json", "")
    _write(f"{root}/single/.a.json.crc", "")
    os.symlink(f"{root}/nowhere", f"{root}/single/dangling.json")
    os.symlink(f"{root}/single/a.json", f"{root}/linked.json")
    store, path = fs._fs_path(spark, root)
    assert fs.file_count(spark, root) == store.getContentSummary(path).getFileCount() == 3
    assert fs.file_count(spark, f"{root}/single/a.json") == 1

    class Store:
        """The file system without the call that lists a whole folder."""

        def __getattr__(self, name):
            assert name != "getContentSummary"
            return getattr(store, name)

    monkeypatch.setattr(fs, "_fs_path", lambda *_: (Store(), path))
    assert fs.file_count(spark, root) == 3


# Made-up records, many of them broken on purpose.
ODD_RECORDS = [
    '[{"machine_id": "a1"}, {"machine_id": "a2", "temperature": "3"}]', "[]", " \t", '\ufeff{"machine_id": "bom"}',
    '{"machine_id": "t1"} {"machine_id": "t2"}', "5", '"x"', "null", '{"machine_id": "d1", "machine_id": "d2"}',
    '{"machine_id": 17.50, "temperature": NaN, "timestamp": 1772445600.10}', '{"machine_id": "c", "temperature": 3',
    '[{"machine_id": "q"}, {"machi', '[1, {"machine_id": "z"}]', '{"machine_id": "r1"}\r{"machine_id": "r2"}\r\n \n{}',
    '{"machine_id": 1e3, "humidity": 7, "status": true}',
]


def test_listed_files_give_the_rows_of_sparks_reader(spark, scratch):
    folder = os.path.join(scratch, "odd +%20")
    for i, text in enumerate(ODD_RECORDS):
        _write(f"{folder}/{i}.json", text)
    _write(f"{folder}/_unfinished.json", "{}")
    with open(f"{folder}/latin.json", "wb") as file:
        file.write('{"machine_id": "é"}\n{"machine_id": "e"}'.encode("latin-1"))
    for indented in (True, False):
        plain = spark.read.schema(EVENT_SCHEMA).option("multiLine", indented).json(folder)
        rows = read_folder(spark, folder, indented)
        assert sorted(str(tuple(r)) for r in rows.drop("source_file").collect()) == sorted(
            str(tuple(r)) for r in plain.collect())
        assert rows.select("source_file").distinct().count() == len(ODD_RECORDS) - 1


def test_pieces_of_a_file_hold_each_line_once(scratch):
    lines = [b"x" * n + b"\n" for n in (0, 5, 1, 30, 0, 2, 7)] + [b"last"]
    path, size = f"{scratch}/lines.jsonl", sum(map(len, lines))
    with open(path, "wb") as file:
        file.writelines(lines)
    for step in range(1, size + 2):
        pieces = [_read_piece({"path": path, "start": start, "size": min(step, size - start), "indented": False})
                  for start in range(0, size, step)]
        assert b"".join(pieces) == b"".join(lines)
        assert all(piece.endswith((b"\n", b"last")) for piece in pieces if piece)
