import pytest

from tests.llm import corpus
from waybill.llm.__main__ import main


def test_cli_runs_job_and_rejects_invalid_job_name(spark, corpus_dir, tmp_path):
    options = ["--tables", corpus_dir, "--output", str(tmp_path / "result")]
    main(["virtual_slot_shards", *options])
    assert spark.read.parquet(options[-1]).count() == len(
        corpus.read_table_rows(corpus_dir, "documents")
    )
    with pytest.raises(SystemExit):
        main(["load_vocabulary", *options])
