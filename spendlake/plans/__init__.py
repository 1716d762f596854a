"""Jobs that write: warehouse loads, report runs and exports, dashboard refresh."""
