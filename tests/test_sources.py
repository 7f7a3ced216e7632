"""Files and catalog tables survive what real exports hold."""

import datetime as dt
import hashlib

from vellum.plans import inference
from vellum.sources.files import scan_csv, write_csv

# Made-up names with everything that CSV files tend to lose.
NAMES = ['say "hi"', '"', "a,b", "back\\slash\\", '\\"', " outer  ", "\t", "two\nlines\r\nand\rmore", "", None, "null", "#1", "é,ü", "'", "\n", '""', ",", "\\N"]


def test_csv_keeps_every_value(spark, tmp_path):
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(NAMES, reversed(NAMES)))] + [(None, None, None), (None, "", None), (99, None, "")]
    write_csv(spark.createDataFrame(rows, "n int, a string, b string").repartition(3), str(tmp_path / "csv"))
    back = scan_csv(spark, str(tmp_path / "csv"), schema="n int, a string, b string")
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))


def test_every_file_is_transcribed_once(spark, tmp_path):
    # Made-up recordings: one is empty, two are equal, one is no text, one can't be heard and one can't be answered.
    files = {"a.bin": b"hello there", "b c.bin": b"", "d.bin": b"hello there", "e.bin": bytes(range(256)), "f.bin": b"noise", "g.bin": b"riddle"}
    folder = tmp_path / "recordings"
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content)
    calls = spark.sparkContext.accumulator(0)

    def speech(name, content):
        calls.add(1)
        if content == b"noise":
            raise ValueError("nothing to hear")
        return f"{name} {len(content)} {hashlib.sha256(content).hexdigest()}"

    def chat(text):
        calls.add(1)
        if text.startswith("g.bin"):
            raise ValueError("no idea")
        return text.upper()

    digest = {name: hashlib.sha256(content).hexdigest() for name, content in files.items()}
    for _ in range(2):
        rows = {r.file_name: r for r in inference.transcribe_files(spark, str(folder), speech, chat, str(tmp_path / "out")).collect()}
        assert {name: (r.size, r.sha256) for name, r in rows.items()} == {name: (len(c), digest[name]) for name, c in files.items()}
        for name, r in rows.items():
            heard = f"{name} {len(files[name])} {digest[name]}"
            assert r.transcript == (None if name == "f.bin" else heard)
            assert r.answer == (None if name in ("f.bin", "g.bin") else heard.upper())
            assert {"f.bin": "nothing to hear", "g.bin": "no idea"}.get(name, "None") in str(r.error)
    # Failed calls are tried three times; nothing is called again for the second result.
    assert calls.value == 5 + 3 + 4 + 3
