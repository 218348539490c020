import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstream.llm.queries import END_ID, TOKENIZER
from tillstream.llm.tokens import Encoder, load_encoder, tokenizer_path


@pytest.fixture(scope="session")
def corpus(medium_shop: str) -> str:
    return medium_shop


@pytest.fixture(scope="session")
def encoder(spark: SparkSession) -> Encoder:
    return load_encoder(spark, tokenizer_path(TOKENIZER), END_ID)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Provide a reference encoder that passes the full text to ``tokenizers`` and appends the end token id."""
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER).removeprefix("file://"))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture
def without_python(spark: SparkSession) -> Iterator[None]:
    """Fail the test if the physical plan of any query it runs contains a Python UDF operator."""

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        executions = store.executionsList(max(0, store.executionsCount() - 50), 50)
        return [executions.apply(index) for index in range(executions.size())]

    prior_ids = {execution.executionId() for execution in get_recent_executions()}
    yield
    plans = [
        run.physicalPlanDescription()
        for run in get_recent_executions()
        if run.executionId() not in prior_ids
    ]
    assert plans and not any(
        re.search("EvalPython|InPandas|InArrow", plan) for plan in plans
    )
