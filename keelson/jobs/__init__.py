"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, root)``, where ``root`` holds ``<table>.parquet`` files,
reads the tables it needs and returns a DataFrame. Parameters such as the
report day, the clock or run ids are keyword arguments with the documented
defaults of the daily schedule. Jobs that write (marts, histories, sinks) put
their output below the shared folder named by ``spark.checkpoint.dir`` unless
an output folder is given.
"""
