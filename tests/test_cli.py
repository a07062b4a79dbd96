"""Tests for the CLI and the hosted-model queries, using stubbed responses instead of a server."""

import json
from urllib.parse import quote

import pytest

from promptframe import cli
from promptframe.queries import hosted
from promptframe.queries.hosted_settings import CONFIG_PREFIX
from promptframe.session import session_settings
from promptframe.sources.tables import create_table
from tests.support import to_multiset


def stub_http_service(body):
    """Return a data URL that serves the same JSON body for every request."""
    return f"data:application/json,{quote(json.dumps(body))}"


def test_list_prints_each_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.get_available_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_prints_query_result(spark, small_data, capsys):
    cli.main(["run", "answer_question", small_data])
    assert "Elijah" in capsys.readouterr().out


def test_run_writes_hosted_model_letters_to_output(spark, small_data, tmp_path):
    output_path = str(tmp_path / "letters")
    token_file = tmp_path / "token"
    # Dummy token, not a real credential.
    token_file.write_text("not-a-real-token")
    url = stub_http_service({"message": "Dear Post"})
    conf_args = [
        f"--conf={CONFIG_PREFIX}text.url={url}",
        f"--conf={CONFIG_PREFIX}tokenFile={token_file}",
    ]
    cli.main(
        [
            "run",
            "generate_letters_hosted_model",
            small_data,
            "--output",
            output_path,
            *conf_args,
        ]
    )
    counts_df = spark.read.parquet(output_path).groupBy("letters", "error").count()
    assert to_multiset(counts_df) == to_multiset([("Dear Post", None, 1000)])


@pytest.fixture
def hosted_services(spark):
    settings = {
        "text.url": stub_http_service(
            {"candidates": [{"text": "SELECT count(*) FROM kid_names"}]}
        ),
        "embedding.url": stub_http_service({"embeddings": [1, 0]}),
        "embedding.model": "even",
        "embedding.dimension": "2",
    }
    with session_settings(
        spark, {CONFIG_PREFIX + key: value for key, value in settings.items()}
    ):
        yield


def test_hosted_model_answers_questions(spark, small_data, hosted_services):
    answers_df = hosted.answer_question_hosted_model(spark, small_data)
    assert {
        row.result for row in answers_df.filter("question IS NOT NULL").collect()
    } == {"100"}


def test_ask_prints_sql_and_result(spark, namespace, hosted_services, capsys):
    create_table(spark.range(37), f"{namespace}.kid_names")
    cli.main(["ask", "How many names?", "--namespace", namespace])
    stdout = capsys.readouterr().out
    assert stdout.startswith("SELECT count(*) FROM kid_names\n")
    assert "37|" in stdout


def test_hosted_queries_require_endpoint_url(spark, small_data):
    with pytest.raises(ValueError, match="set spark.promptframe.text.url"):
        hosted.generate_letters_hosted_model(spark, small_data)
