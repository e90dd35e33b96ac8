"""Jobs that build cleansed, current and historical records from staged registry versions."""
