"""Named jobs. Each public function takes a SparkSession and the folder of the
source tables (plus optional parameters) and returns a DataFrame."""
