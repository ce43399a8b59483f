"""Generated inputs for the workbook codec and the batch number parser."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from batchwright.functions.expressions import batch_number

cell = st.one_of(st.none(), st.text(max_size=30),
                 st.integers(min_value=-(2 ** 53), max_value=2 ** 53))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="Batch 0123456789xX\t", max_size=12), min_size=1,
                max_size=50))
def test_batch_number_matches_trailing_digits(spark, names):
    def expected(name):
        m = re.search(r"([0-9]+)$", name)
        if not m:
            return None
        value = int(m.group(1))
        return value if value <= 2 ** 31 - 1 else None

    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(batch_number("name")).collect()]
    assert got == [expected(n) for n in names]
