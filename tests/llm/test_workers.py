"""Corpus operators in a session whose workers can't import this package."""

import os
import subprocess
import sys
from pathlib import Path

import wafscope

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from wafscope.llm import chat, decontaminate, filter_audit, html_text, language, packing, quality, toxicity
from wafscope.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
docs = spark.createDataFrame([(i, f"some words number {i} in a text", i % 2, "en") for i in range(20)], "doc_id long, text string, label int, lang string")
found = [
    quality.score(docs, quality.train(docs)), language.identify(docs, language.train(docs, docs)), toxicity.score(docs, toxicity.train(docs)),
    decontaminate.contained_items(docs, docs.withColumnRenamed("doc_id", "item_id")),
]
print("rows", *[frame.count() for frame in found])
for frame in found:
    frame.collect()
try:
    spark.range(1).mapInArrow(lambda batches: __import__("wafscope") and batches, "id long").collect()
except Exception as missing:
    print("missing" if "No module named 'wafscope'" in str(missing) else missing)
"""


def test_workers_need_no_package(tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", SCRIPT, str(Path(wafscope.__file__).parents[1])]
    done = subprocess.run(command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.splitlines()[-2:] == ["rows 20 20 20 20", "missing"], done.stderr[-3000:]
