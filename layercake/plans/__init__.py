"""Query plans: each public function takes (spark, folder) and returns a DataFrame."""
