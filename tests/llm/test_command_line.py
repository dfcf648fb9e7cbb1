"""Tests that the CLI publishes the result of a corpus job."""

from framelake.llm.__main__ import main
from framelake.storage.runs import get_latest_run
from tests.support import read_table_rows


def test_publishes_conversations_as_training_examples(
    spark, small_corpus, tmp_path, capsys
):
    main(["format_conversations", small_corpus, "--out", str(tmp_path)])
    run = get_latest_run(spark, tmp_path)
    assert run.folder in capsys.readouterr().out
    conv_ids = {
        row["conv_id"] for row in read_table_rows(small_corpus, "conversations")
    }
    assert run.read("result").filter("valid").count() == len(conv_ids)
