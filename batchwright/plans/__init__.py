"""Jobs taking a Spark session and the folder of the table snapshots and
returning a DataFrame. Each job whose result SQL can state sits beside a
``*_SQL`` constant holding that statement."""
