"""Reports and analytics for outreach campaigns that use voice calls, SMS and payment links."""
