"""Clean, profile, cluster and search a catalog of television shows on Apache Spark."""
