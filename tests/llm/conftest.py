import pickle
import subprocess
import sys

import pytest
from pyspark.serializers import CloudPickleSerializer

UNPICKLE_WITHOUT_LIBRARY_SCRIPT = """
import pickle, sys
sys.modules["wildledger"] = None
from pyspark.core import broadcast
broadcast._from_id = lambda _: None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@pytest.fixture(scope="module", autouse=True)
def task_code_needs_no_installed_library():
    """Check that everything a test module sends to executors can be unpickled without this library installed."""
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def capture_dumps(serializer, obj):
        payloads.append(original_dumps(serializer, obj))
        return payloads[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", capture_dumps)
        yield
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_LIBRARY_SCRIPT],
        input=pickle.dumps(payloads),
        check=True,
        timeout=300,
    )
