"""Traffic reports: headers, timing, hosts, services, flows and dominant patterns."""
