"""Given names by gender and script, and the syllables that invented family names are built from."""

from __future__ import annotations

#: Common given names. Each is replaced by another of its own line.
GIVEN = {
    ("Latin", "female"): "Alice Anna Barbara Carmen Catherine Charlotte Claire Elena Elizabeth Emily Emma Greta Hannah Helga Ingrid "
                         "Isabella Jennifer Jessica Julia Laura Linda Lucía Margaret María Marie Mary Nicole Olivia Patricia Sarah Sofía Sophie Susan Ursula "
                         "Aisha Amanda Ana Andrea Angela Birgit Brigitte Camille Deborah Fatima Heike Isabel Karen Katharina Kimberly Lisa Mei Monika "
                         "Nancy Petra Pilar Priya Rebecca Sabine Sandra Sharon Stephanie Teresa Yuki",
    ("Latin", "male"): "Andrew Antonio Carlos Charles Christopher Daniel David Diego Edward François Frank Friedrich George Günther Henry "
                       "James Javier Jean Johann John José Joseph Karl Kevin Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William "
                       "Ahmed Alejandro Anthony Brian Donald Fernando Francisco Hans Hiroshi Jeffrey Jorge Joshua Juan Jürgen Kenneth Klaus Luis Manuel "
                       "Mohammed Nicolas Olivier Pablo Philippe Raj Ronald Steven Timothy Uwe Wei Werner Wolfgang",
    ("Cyrillic", "female"): "Анна Екатерина Елена Ирина Людмила Мария Наталья Ольга Светлана Татьяна",
    ("Cyrillic", "male"): "Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}

#: Titles that mark the capitalised word after them as a family name, by gender.
TITLES = {
    "female": "Mrs Ms Miss Mme Madame Frau Señora Doña",
    "male": "Mr Monsieur Herr Señor Don",
}

#: Small words that join the parts of a family name.
PARTICLES = frozenset("al bin d da das de del della den der di do dos du e ibn l la las le los ten ter van von y zu zum zur".split())

#: First and last parts of an invented syllable, and endings of family names by gender.
SYLLABLES = {
    "Latin": ("b br d f g h k l m n p r s t v w".split(), "a e i o u an en in or el".split(), {"female": "", "male": ""}),
    "Cyrillic": ("б в г д к л м н п р с т".split(), "а е и о у ан ор ел".split(), {"female": "ова", "male": "ов"}),
    "Greek": ("β γ δ κ λ μ ν π ρ τ".split(), "α ε ι ο αν ελ".split(), {"female": "ου", "male": "ος"}),
}
