"""Jobs: one function of (spark, source folder) per warehouse job or report."""
