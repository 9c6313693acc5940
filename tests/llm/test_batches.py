import pickle
import subprocess
import sys
from types import SimpleNamespace

import pyarrow as pa

from wakeline.llm.batches import blocks, flatten_bytes, share
from wakeline.llm.vantage_tree import HammingSubspace


def test_blocks_respect_size_limits_without_splitting_texts():
    texts = pa.array(["ab", "cd", "much too long", "", "", "", "", "é"])
    actual = [texts[block] for block in blocks(texts, max_bytes=4, max_rows=3)]
    assert [block.to_pylist() for block in actual] == [
        ["ab", "cd"],
        ["much too long"],
        ["", "", ""],
        ["", "é"],
    ]
    data, offsets = flatten_bytes(actual[-1])
    assert (data.tobytes().decode(), offsets.tolist()) == ("é", [0, 0, 2])


def test_broadcast_model_unpickles_when_package_is_not_importable():
    payload = share(
        SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps)),
        HammingSubspace(255, 1),
    )
    script = "import pickle, sys; sys.modules['wakeline'] = None; print(pickle.load(sys.stdin.buffer).mask)"
    assert (
        subprocess.run(
            [sys.executable, "-c", script], input=payload, capture_output=True
        ).stdout.strip()
        == b"255"
    )
