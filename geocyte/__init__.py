"""geocyte: batch analytics on Spark for geotagged photos and flow-cytometry cells."""
