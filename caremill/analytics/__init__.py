"""Reports on patients, conditions, medications, encounters and symptoms."""
