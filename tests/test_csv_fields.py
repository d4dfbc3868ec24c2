"""Round-trip tests for CSV field splitting, using Python's CSV writer as the reference."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.functions.text import split_csv_fields
from barloom.schemas import LINE_SCHEMA
from barloom.session import create_local_df

RECORDS = st.lists(
    st.lists(st.text(" ,\"\\'%aé\N{ROCKET}", max_size=6), min_size=1, max_size=5),
    min_size=20,
)


def to_csv_line(record, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
    return buffer.getvalue()


@settings(max_examples=15, deadline=None, database=None)
@given(RECORDS, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_split_csv_fields_round_trips_csv_writer_output(spark, records, quoting):
    lines_df = create_local_df(
        spark,
        [("any.csv", to_csv_line(record, quoting)) for record in records],
        LINE_SCHEMA,
    )
    assert [
        fields for (fields,) in lines_df.selectExpr(split_csv_fields("line")).collect()
    ] == records
