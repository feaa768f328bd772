import pytest

from planledger import runtime
from planledger.llm.bpe import Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the join strategies used for large corpora."""
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", -1)
    with runtime.session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
