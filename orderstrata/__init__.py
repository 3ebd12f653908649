"""A layered order warehouse on Spark, fed by change data capture (CDC) streams."""
