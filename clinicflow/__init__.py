"""clinicflow: clinic operations analytics on Spark.

Booking events become running totals and anchored hourly rates, bookings become
priced invoices and invoice documents, request tables are applied to the
appointment, invoice, patient and user tables, and container logs are shaped
and labelled.  Every job is a DataFrame-to-DataFrame function, in batch and,
where the data arrives as a stream, in Structured Streaming.

Layout:

- ``functions``: column expressions (lenient JSON, number and time parsing,
  formatting) and distributed numbering helpers.
- ``sources``: table readers, stream readers and sinks.
- ``operators``: the batch operators, one module per business area.
- ``streaming``: the streaming jobs built from the same operators.
- ``plans``: ready-made jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
