"""Ready-made jobs over a folder of tables: batch, streams and keyed-write runners."""
