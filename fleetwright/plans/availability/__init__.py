"""Connection probe monitoring: status history, outage detection and outage risk scoring."""
