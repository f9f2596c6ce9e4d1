"""Collections and aliases stored as ordinary Spark output folders."""
