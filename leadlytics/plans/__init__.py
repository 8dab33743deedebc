"""Report definitions, the derived-table wiring and the refresh jobs."""
