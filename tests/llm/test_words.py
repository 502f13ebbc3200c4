import tracemalloc

import numpy as np
import pyarrow as pa

from logweave.llm import toxicity


def test_scoring_many_texts_takes_little_memory():
    # Made-up texts of 4 MB in all.
    texts = pa.array([" ".join(f"word{i * k % 9973}" for k in range(400)) for i in range(1200)])
    model = toxicity.ToxicityModel(toxicity.CharacterModel({}, {}), np.arange(9, dtype=np.uint64), np.zeros(9), 0.0)
    tracemalloc.start()
    scores = model.score(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == len(texts)
    assert peak < 60e6, peak
