"""Jobs of the employee-compensation warehouse. Each job is a function ``(spark, root)`` that
reads the tables stored under ``root`` and returns its result as a DataFrame; jobs that
maintain a table also write it, below the session's checkpoint folder."""
