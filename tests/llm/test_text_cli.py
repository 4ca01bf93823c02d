from __future__ import annotations

import math

import pytest

from kickcast.llm.cli import main
from tests.llm.corpora import make_documents_df


def test_cli_commands_run_end_to_end(spark, tmp_path):
    # The email address is synthetic.
    make_documents_df(spark, [(1, "Write to ann@example.org")]).write.parquet(
        f"{tmp_path}/docs"
    )

    def run_command(command: str, *options: str):
        main([command, f"{tmp_path}/docs", f"{tmp_path}/{command}", *options])
        return spark.read.parquet(f"{tmp_path}/{command}")

    assert run_command("redact").first()["clean_text"] == "Write to <email>"
    assert run_command("encode").first()["piece_ids"]
    assert run_command("count-ngrams").count() == 1 + 5 + 4 + 3
    scored_row = run_command(
        "perplexity", "--counts", f"{tmp_path}/count-ngrams"
    ).first()
    assert scored_row["log_score"] == pytest.approx(math.log(1 / 5))
    with pytest.raises(SystemExit):
        run_command("decontaminate")
