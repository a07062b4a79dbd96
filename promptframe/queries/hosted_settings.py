"""Create hosted model clients from the Spark configuration.

- ``spark.promptframe.text.url`` and, if the service requires it, ``spark.promptframe.text.model``
- ``spark.promptframe.embedding.url``, ``.model`` and ``.dimension``, for answering questions,
  and ``.batches=true`` if that service accepts a batch of texts rather than one text per request
- ``spark.promptframe.tokenFile``: optional path to a bearer token file present on every node
"""

from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from promptframe.models.base import Embedder
from promptframe.models.calls import CallPolicy
from promptframe.models.hosted import (
    Endpoint,
    HostedClient,
    HostedEmbedder,
    ServiceEmbedder,
)
from promptframe.operators.inference import ClientModel

CONFIG_PREFIX = "spark.promptframe."


def create_hosted_model(spark: SparkSession) -> ClientModel:
    """Create a hosted language model that runs one task per core and records permanent failures."""
    client = HostedClient(
        _create_endpoint(spark, "text.url"),
        spark.conf.get(CONFIG_PREFIX + "text.model", None),
    )
    policy = CallPolicy(
        tasks=spark.sparkContext.defaultParallelism, on_failure="record"
    )
    return ClientModel(client, policy)


def create_hosted_embedder(spark: SparkSession) -> Embedder:
    """Create a hosted embedder, batching requests if ``embedding.batches`` is true."""
    endpoint = _create_endpoint(spark, "embedding.url")
    model_name = _get_required_setting(spark, "embedding.model")
    dimension = int(_get_required_setting(spark, "embedding.dimension"))
    if spark.conf.get(CONFIG_PREFIX + "embedding.batches", "false") == "true":
        return HostedEmbedder(endpoint, model_name, dimension)
    return ServiceEmbedder(endpoint.post, model_name, dimension)


def _create_endpoint(spark: SparkSession, setting: str) -> Endpoint:
    url = _get_required_setting(spark, setting)
    token_file = spark.conf.get(CONFIG_PREFIX + "tokenFile", None)
    return (
        Endpoint(url, partial(_read_bearer_header, token_file))
        if token_file
        else Endpoint(url)
    )


def _read_bearer_header(token_file: str) -> dict[str, str]:
    return {"Authorization": f"Bearer {Path(token_file).read_text().strip()}"}


def _get_required_setting(spark: SparkSession, setting: str) -> str:
    value = spark.conf.get(CONFIG_PREFIX + setting, None)
    if not value:
        raise ValueError(
            f"This query calls a hosted model; set {CONFIG_PREFIX}{setting}"
        )
    return value
