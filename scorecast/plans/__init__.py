"""Whole jobs. Each public function takes ``(spark, data_dir)``, reads the tables of
``data_dir``, and returns a DataFrame; jobs that write tables put them under the
session's checkpoint folder and return what they read back."""
