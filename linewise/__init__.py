"""linewise: factory-data analytics on Spark.

Cycle times from PLC signal logs (edge detection, FIFO/LIFO start-end pairing,
daily outlier trimming), profiling of wide measurement tables, smoothed
conditional-frequency models, and paginated master-data extracts, all written
as DataFrame plans that Catalyst and AQE can distribute.

Sub-packages:

* ``functions``  column expressions (time text, names, page labels, numbers)
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``sources``    readers and writers (log folders, CSV, JDBC, catalogs)
* ``plans``      end-to-end jobs that read a folder of tables
* ``streaming``  Structured Streaming versions of the detector
"""

__version__ = "0.1.0"
