"""Campaign analytics for calls, texts and payment links."""
