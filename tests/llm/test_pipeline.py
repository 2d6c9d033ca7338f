import zlib

import corpus_pipeline
from rowtide.llm.packing import assemble_sequences
from tests.llm.test_packing import count_sequences
from tests.support import collect_dicts


def test_pipeline_end_to_end(spark, data_root):
    result_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in assemble_sequences(result_df).collect()
    }
    packed = collect_dicts(result_df)
    for row in packed:
        token_bytes = sequences[row["sequence_id"]][4 * row["offset"] :][
            : 4 * row["length"]
        ]
        assert zlib.crc32(token_bytes) == row["ids_crc32"]
    assert (
        0
        < count_sequences(packed, 2048)
        < 1.1 * sum(row["length"] for row in packed) / 2048
    )
