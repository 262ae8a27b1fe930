"""MES operators for tool plan matrices, workflows and the uploads that maintain them."""
