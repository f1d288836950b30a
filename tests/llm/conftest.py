import os

# Workers import the package from the folder that holds it.
_root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([_root, os.environ.get("PYTHONPATH", "")])
