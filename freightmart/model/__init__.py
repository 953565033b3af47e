"""Table schemas, constraints and business constants. None of these require a SparkSession."""
