"""End-to-end jobs over a folder of tables, one function per job taking ``(spark, tables_dir)``.

* ``readings`` -- the readings feed: parsing, lateness, windowed minimum, windows, totals.
* ``cells`` -- the cell table and the count writer.
* ``files`` -- text files that landed in a folder.
* ``topics`` -- topic messages, and counts over both text sources.
"""
