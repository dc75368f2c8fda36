"""Tests that retrying tasks that fail midway (e.g. on executor loss) does not change results."""

import subprocess
import sys
from pathlib import Path

import gridform

# Enabling task retries requires a separate SparkSession, so this runs in a subprocess.
PROGRAM = """
import sys
from pathlib import Path

from pyspark import TaskContext

from gridform.llm.packing import pack_sequences
from gridform.llm.token_files import write_token_files
from gridform.llm.tokenizing import Vocabulary
from gridform.session import build_session
from tests.llm.made_up import documents, prose


class Unreliable(Vocabulary):
    def encode(self, texts):
        if TaskContext.get().attemptNumber() == 0 and "trap" in texts.to_pylist():
            raise RuntimeError("made-up loss")
        return super().encode(texts)


spark = build_session("local[2, 2]", {"spark.sql.shuffle.partitions": "2"})
spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
spark.sparkContext.setLogLevel("OFF")
docs = documents(spark, [(n, "trap" if n % 20 == 17 else prose(n, 30)) for n in range(40)])
results = []
for kind in (Vocabulary, Unreliable):
    vocabulary, folder = kind.load(2), Path(sys.argv[1], kind.__name__)
    stored = write_token_files(docs, str(folder), vocabulary).read()
    results.append([sorted(x.collect()) for x in (stored, pack_sequences(docs, vocabulary, 64))])
assert len(list((folder / "tokens").iterdir())) == 4, "each task leaves a broken shard behind"
assert results[0] == results[1] and len(results[0][0]) == 40
"""


def test_task_retries_do_not_change_token_files_or_packing(tmp_path):
    root = Path(gridform.__file__).parent.parent
    subprocess.run(
        [sys.executable, "-c", PROGRAM, tmp_path], check=True, cwd=root, timeout=300
    )
