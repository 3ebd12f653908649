"""Ready-to-run queries. Each takes a Spark session and the input data directory, and returns a DataFrame.

Queries that write data take a ``target`` folder. Reusing it resumes the job; if it is omitted, a new folder under
``spark.checkpoint.dir`` is used. Streaming queries process all available input and then return.

Time-dependent queries take the time as a parameter, which defaults to ``RUN_CLOCK`` so that runs are reproducible.
"""

from datetime import datetime

RUN_CLOCK = datetime(2024, 1, 15, 12)
RUN_DATE = RUN_CLOCK.date()
