"""Tests for running operators from the command line."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cupel.llm.__main__ import main
from tests.llm.support import sample_rows
from tests.support import data_folder


def test_job_writes_output_and_fails_if_path_exists(spark, tmp_path):
    arguments = [
        "page_texts",
        "--data",
        str(data_folder("sf0.001")),
        "--out",
        f"{tmp_path}/out",
    ]
    main(arguments, spark)
    assert len(pq.read_table(tmp_path / "out")) == len(sample_rows("pages", "sf0.001"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(arguments, spark)


@pytest.mark.parametrize(
    ("arguments", "told"),
    [
        (["--help"], "150% of all words"),
        (["pseudonymised_texts", "--data=a", "--out=b"], "--key"),
    ],
)
def test_help_describes_jobs_and_pseudonymisation_requires_key(capsys, arguments, told):
    with pytest.raises(SystemExit):
        main(arguments)
    assert told in " ".join("".join(capsys.readouterr()).split())
