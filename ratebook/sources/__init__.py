"""Sources and sinks: offer documents, the offer index, rate cards, the intake
sheet, CSV and Parquet folders, JDBC tables and the HTTP price service."""
