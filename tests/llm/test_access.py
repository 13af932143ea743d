"""Tests for the corpus job CLI and for model deserialization on executors."""

import subprocess
import sys

from pyspark import cloudpickle

from matchlake.cli import main
from matchlake.llm.__main__ import JOBS
from matchlake.llm.phrases import PhraseParser
from matchlake.llm.quality import QualityModel
from matchlake.llm.secrets import SecretScanner
from matchlake.llm.tokens import TextEncoder
from matchlake.llm.toxicity import ToxicityModel


def test_cli_saves_job_output(spark, samples, tmp_path):
    main(
        ["document_shards", f"{samples}/sf0.001", "--save", str(tmp_path / "out")], JOBS
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200


def test_models_unpickle_without_library_installed():
    pickled = cloudpickle.dumps(
        [PhraseParser, QualityModel, SecretScanner, TextEncoder, ToxicityModel]
    )
    script = "import pickle, sys; sys.modules['matchlake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)
