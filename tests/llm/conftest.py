import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridform.llm.tokenizing import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def spark(spark) -> SparkSession:
    """A session with a few partitions and no AQE coalescing, so even small tables span partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    return session


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
