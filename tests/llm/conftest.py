import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.made_up import DOCUMENTS_SCHEMA, make_edge_case_documents
from tests.made_up import frame


@pytest.fixture(scope="session")
def sample_dir(sample_root: str) -> str:
    return f"{sample_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_documents(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    path = f"{tmp_path_factory.mktemp('odd')}/documents"
    frame(spark, make_edge_case_documents(), DOCUMENTS_SCHEMA).repartition(
        3
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    path = f"{tmp_path_factory.mktemp('empty')}/documents"
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)
