"""What a physical plan sends between tasks."""


def shuffled_types(node):
    """The column types of every exchange in a plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return shuffled_types(node.initialPlan())
    found = [x for i in range(node.children().size()) for x in shuffled_types(node.children().apply(i))]
    if node.nodeName() == "Exchange":
        found.append([node.output().apply(i).dataType().simpleString() for i in range(node.output().size())])
    return found
