"""Models fitted on Spark: message classification, topics, upgrade risk and upgrade duration."""
